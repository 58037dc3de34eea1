-- uses: logged_cases
SELECT range::INT AS band,
    count(*) AS cases,
    avg(probability) AS mean_probability,
    avg(label) AS purchase_rate,
    avg((probability - label) ** 2) AS brier
FROM range(10)
JOIN logged_cases ON probability >= range / 10 AND (probability < (range + 1) / 10 OR range = 9)
GROUP BY range
