-- needs: _lake
SELECT programme, site_id, wave, "round", direction, count(DISTINCT floor(time_s / 900)) AS slots,
       count(DISTINCT floor(time_s / 900)) / 64.0 AS completeness
FROM lake WHERE time_s >= 21600 AND time_s < 79200
GROUP BY programme, site_id, wave, "round", direction
