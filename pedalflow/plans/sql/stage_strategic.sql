-- needs: _staging
SELECT * FROM stage_s
