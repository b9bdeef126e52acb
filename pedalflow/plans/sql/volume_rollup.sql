-- needs: _rollup
SELECT * FROM rollup_out
