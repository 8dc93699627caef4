-- uses: dated_reads
SELECT strftime(the_month, '%Y-%m-%d') AS from_text, strftime(last_day(the_month), '%Y-%m-%d') AS to_text,
       strftime(the_month, '%Y%m%d_') || strftime(last_day(the_month), '%Y%m%d') AS stamp,
       CAST(the_month AS TIMESTAMP) AS opens_at, last_day(the_month) + TIME '23:59:00' AS closes_at,
       count(*) AS reading_count
FROM dated_reads
WHERE read_at <= last_day(the_month) + TIME '23:59:00'
GROUP BY the_month
