WITH cleaned AS (
    SELECT business_entity_id AS id, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS family
    FROM person
    WHERE given <> '' AND family <> ''
),
-- rests[i] is the first name without its code point i.
named AS (SELECT *, [left(given, i) || substr(given, i + 2) FOR i IN range(length(given))] AS rests FROM cleaned)
SELECT a.id AS business_entity_id, count(*) AS match_cnt, count(*) FILTER (a.given = b.given) AS exact_cnt,
       coalesce(min(b.id) FILTER (a.given = b.given), min(b.id)) AS best_match_id
FROM named AS a JOIN named AS b ON a.family = b.family AND a.id <> b.id
WHERE list_contains(a.rests, b.given) OR list_contains(b.rests, a.given)
   OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.rests, b.rests)])
GROUP BY 1
