-- needs: _register
SELECT * FROM register
