-- needs: _staging
SELECT * FROM fact_c
