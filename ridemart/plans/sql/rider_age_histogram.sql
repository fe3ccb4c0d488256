WITH ages AS (SELECT CASE WHEN regexp_full_match(trim(birthday_date), '\d{4}-\d{2}-\d{2}') THEN CAST(date_sub('year', TRY_CAST(trim(birthday_date) AS DATE), current_date) AS INTEGER) END AS age FROM riders),
b AS (SELECT min(age) AS lo, max(age) AS hi FROM ages),
binned AS (
  SELECT CASE WHEN b.hi > b.lo THEN least(CAST(floor(10 * (age - b.lo) / (b.hi - b.lo)) AS INTEGER), 9) ELSE 5 END AS bin
  FROM ages, b WHERE age IS NOT NULL
),
spine AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i), b WHERE b.lo IS NOT NULL)
SELECT s.bin,
       CASE WHEN b.hi > b.lo THEN b.lo + s.bin * (b.hi - b.lo) / 10.0 ELSE b.lo - 0.5 + s.bin * 0.1 END AS lower,
       CASE WHEN s.bin = 9 THEN (CASE WHEN b.hi > b.lo THEN b.hi * 1.0 ELSE b.hi + 0.5 END)
            WHEN b.hi > b.lo THEN b.lo + (s.bin + 1) * (b.hi - b.lo) / 10.0 ELSE b.lo - 0.5 + (s.bin + 1) * 0.1 END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = s.bin) AS riders
FROM spine s, b
