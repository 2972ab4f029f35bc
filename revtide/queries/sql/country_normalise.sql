SELECT * REPLACE (CASE country WHEN 'US' THEN 'USA' WHEN 'DE' THEN 'Germany' ELSE country END AS country) FROM users
