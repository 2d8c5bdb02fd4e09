WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, length(trimmed) >= 100 OR count(*) OVER (PARTITION BY trimmed) >= 10 AS telling
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed FROM lines)
    WHERE trimmed <> ''
), triples AS (
    SELECT doc_id, list(place) OVER ahead AS places, list(trimmed) OVER ahead AS run, list(telling) OVER ahead AS tells
    FROM filled
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, places[1] AS first_line, places[size] AS last_line
    FROM (SELECT *, generate_subscripts(run, 1) AS size FROM triples)
    WHERE size = 3 OR list_bool_or(tells[:size])
    QUALIFY row_number() OVER (PARTITION BY run[:size] ORDER BY doc_id, places[1]) > 1
), removed AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run_no
    FROM (SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS place FROM later)
)
SELECT doc_id, count(line) AS n_lines, count(run_no) AS n_removed, count(DISTINCT run_no) AS n_runs,
       if(n_lines = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (run_no IS NULL), '')) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
