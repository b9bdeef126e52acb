-- needs: _dominant
SELECT * FROM dominant
