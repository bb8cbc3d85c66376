-- What a CSV export must give back: the labelled table, with NaN and empty text as null.
SELECT row_number() OVER (ORDER BY passenger_id) - 1 AS row_no, passenger_id, survived, pclass,
       nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, if(isnan(age), NULL, age) AS age, sibsp, parch,
       nullif(ticket, '') AS ticket, if(isnan(fare), NULL, fare) AS fare, nullif(cabin, '') AS cabin,
       nullif(embarked, '') AS embarked
FROM passengers
