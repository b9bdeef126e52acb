-- needs: _lengths
SELECT * FROM lengths
