WITH active AS (
    SELECT author, day, min(day) OVER (PARTITION BY author) AS cohort_day
    FROM {posts} WHERE epoch_us(event_ts) > 0
),
sizes AS (SELECT cohort_day, count(DISTINCT author) AS cohort_size FROM active GROUP BY ALL)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_after, count(DISTINCT author) AS authors,
       cohort_size, authors / cohort_size AS share
FROM active JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
