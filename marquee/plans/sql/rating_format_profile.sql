-- rating_format_profile: reference definition over the raw tables.
WITH e AS (SELECT unnest(Ratings) AS r FROM film)
SELECT r.Source AS source, CASE WHEN r.Value IS NULL THEN 'null' WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?/10') THEN 'x/10'
            WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?%') THEN 'x%' WHEN regexp_full_match(r.Value, '[0-9]+(\.[0-9]+)?/100') THEN 'x/100' ELSE 'other' END AS format, count(*) AS ratings FROM e GROUP BY 1, 2
