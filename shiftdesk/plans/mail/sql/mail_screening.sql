-- uses: inbox_mail
SELECT message_id, sender, summary,
       CASE WHEN NOT EXISTS (FROM desk_rules WHERE list_name = 'allow' AND contains(sender, entry)) THEN 'untrusted'
            WHEN contains(recipients, 'reports@desk.example') IS NOT TRUE THEN 'misaddressed'
            WHEN EXISTS (FROM desk_rules WHERE list_name = 'ignore' AND sender = entry) THEN 'ignored'
            ELSE 'passed' END AS verdict
FROM inbox_mail
