-- needs: _enriched
SELECT * FROM enriched_s
