-- Survivors and deaths under six groupings of the passengers.
WITH recoded AS (
    SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare,
                      CASE sex WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END AS sex)
    FROM passengers
), filled AS (
    SELECT * REPLACE (coalesce(age, if(pclass IS NULL, NULL, median(age) OVER (PARTITION BY pclass)),
                               round_even(avg(age) OVER (), 0)) AS age)
    FROM recoded
), features AS (
    SELECT *, 1 + sibsp + parch AS family_size,
           CASE WHEN age <= 12 THEN 'Kid' WHEN age <= 18 THEN 'Teen' WHEN age <= 60 THEN 'Adult'
                WHEN age > 60 THEN 'Older' END AS age_group
    FROM filled
), members AS (
    SELECT 'sex' AS breakdown, survived, sex FROM features WHERE sex IS NOT NULL
    UNION ALL BY NAME
    SELECT 'pclass' AS breakdown, survived, pclass FROM features WHERE pclass IS NOT NULL
    UNION ALL BY NAME
    SELECT 'sex,age_group' AS breakdown, survived, sex, age_group FROM features
    WHERE sex IS NOT NULL AND age_group IS NOT NULL
    UNION ALL BY NAME
    SELECT 'family_size' AS breakdown, survived, family_size FROM features WHERE family_size IS NOT NULL
    UNION ALL BY NAME
    SELECT 'fare_band' AS breakdown, survived, (10 * floor(fare / 10))::BIGINT AS fare_band FROM features
    WHERE fare IS NOT NULL
    UNION ALL BY NAME
    SELECT 'pclass,sex,embarked' AS breakdown, survived, pclass, sex, embarked FROM features
    WHERE pclass IS NOT NULL AND sex IS NOT NULL AND embarked IS NOT NULL
)
SELECT breakdown, sex, pclass, age_group, family_size, fare_band, embarked,
       count(*) FILTER (survived = 1) AS survivors, count(*) FILTER (survived = 0) AS deaths, avg(survived) AS rate
FROM members
WHERE survived IN (0, 1)
GROUP BY ALL
