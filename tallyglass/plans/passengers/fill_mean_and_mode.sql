-- Eight columns filled by mean, rounded mean, mode or a constant.
WITH raw AS (
    SELECT * REPLACE (if(isnan(fare), NULL, fare) AS fare, if(isnan(age), NULL, age) AS age) FROM passengers
), fills AS (
    SELECT (SELECT avg(fare) FROM raw) AS fare,
           (SELECT round_even(avg(age), 0) FROM raw) AS age,
           (SELECT pclass FROM raw GROUP BY 1 ORDER BY count(pclass) DESC, 1 LIMIT 1) AS pclass,
           (SELECT sex FROM raw GROUP BY 1 ORDER BY count(sex) DESC, 1 LIMIT 1) AS sex,
           (SELECT ticket FROM raw GROUP BY 1 ORDER BY count(ticket) DESC, 1 LIMIT 1) AS ticket,
           (SELECT embarked FROM raw GROUP BY 1 ORDER BY count(embarked) DESC, 1 LIMIT 1) AS embarked
)
SELECT passenger_id, coalesce(r.fare, f.fare) AS fare, coalesce(r.age, f.age) AS age,
       coalesce(r.pclass, f.pclass) AS pclass, coalesce(r.sex, f.sex) AS sex, coalesce(r.ticket, f.ticket) AS ticket,
       coalesce(r.embarked, f.embarked) AS embarked, coalesce(r.cabin, 'Unknown') AS cabin,
       coalesce(r.parch, 0) AS parch,
       (r.fare IS NULL AND f.fare IS NOT NULL)::INT + (r.age IS NULL AND f.age IS NOT NULL)::INT
       + (r.pclass IS NULL AND f.pclass IS NOT NULL)::INT + (r.sex IS NULL AND f.sex IS NOT NULL)::INT
       + (r.ticket IS NULL AND f.ticket IS NOT NULL)::INT + (r.embarked IS NULL AND f.embarked IS NOT NULL)::INT
       + (r.cabin IS NULL)::INT + (r.parch IS NULL)::INT AS n_filled
FROM raw r, fills f
