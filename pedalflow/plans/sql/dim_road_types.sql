-- needs: _register
SELECT * FROM dim_rt
