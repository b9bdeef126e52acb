-- needs: _lake
SELECT programme, source_file, published_at, wave, site_id, "date", weather, time_s, "day", "round", direction,
       path, "mode", "count"
FROM lake
