-- uses: interval_service_level
WITH centred AS (
    SELECT *, count(*) OVER alike AS peers, median(offered) OVER alike AS usual
    FROM interval_service_level
    WHERE offered IS NOT NULL AND interval_name <> 'Unassigned'
    WINDOW alike AS (PARTITION BY skill_id, skill_name, interval_name, isodow(local_date) > 5)
)
SELECT skill_id, skill_name, local_date, interval_name, offered, peers, usual,
       median(abs(offered - usual)) OVER (PARTITION BY skill_id, skill_name, interval_name, isodow(local_date) > 5)
           AS spread
FROM centred
QUALIFY peers >= 8 AND abs(offered - usual) > 5 * greatest(spread, 1)
