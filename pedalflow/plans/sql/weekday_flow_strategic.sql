-- needs: _flows
SELECT * FROM flow_s
