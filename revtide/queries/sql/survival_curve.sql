SELECT *, product(1 - stopped / at_risk) OVER (ORDER BY month_number) AS survival
FROM (
    SELECT CAST(age AS INT) AS month_number, count(*) AS at_risk, count(*) FILTER (age = months) AS stopped
    FROM (
        SELECT months, unnest(generate_series(1, if(is_open, months - 1, months))) AS age
        FROM customer_spells
        WHERE spell_no = 1
    )
    GROUP BY age
)
