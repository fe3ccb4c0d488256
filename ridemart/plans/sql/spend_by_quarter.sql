SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS sum_of_amount, CAST(quarter(date) AS INTEGER) AS payment_quarter
FROM payments
GROUP BY 2
ORDER BY 2 NULLS FIRST
