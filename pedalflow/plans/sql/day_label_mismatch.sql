-- needs: _lake
SELECT programme, source_file,
       count(CASE WHEN "day" <> CASE WHEN dayofweek("date") IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END THEN 1 END)
         AS mismatched_rows,
       count(*) AS checked_rows
FROM lake
WHERE "date" IS NOT NULL AND "day" IN ('Weekday', 'Weekend')
GROUP BY programme, source_file
HAVING count(CASE WHEN "day" <> CASE WHEN dayofweek("date") IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END THEN 1 END) > 0
