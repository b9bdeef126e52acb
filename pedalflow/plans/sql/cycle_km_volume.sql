-- needs: _volume
SELECT * FROM volume
