-- needs: _register
SELECT * FROM locations
