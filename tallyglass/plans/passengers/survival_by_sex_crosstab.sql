-- Women and men per outcome.
SELECT survived, count(*) FILTER (sex = 'female') AS women, count(*) FILTER (sex = 'male') AS men
FROM passengers
WHERE survived IS NOT NULL AND sex IN ('female', 'male')
GROUP BY survived
