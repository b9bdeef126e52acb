"""DataFrame -> DataFrame operators of the survey pipeline.

- `lake`: current file versions, merges, duplicates, version diffs
- `staging`: staging filters, the site register, dimensions and wide facts
- `flows`: weekday flows, dominant season, change against baselines
- `network`: network lengths, cycle-km volume, intensity and roll-ups
- `repair`: rebuilding CSV records from raw lines, quarantine, typed parsing
- `insights`: analyses over the flow and count models
- `quality`: data-quality reports and data tests
- `geometry`: road segment lengths per monitoring zone
- `profiles`: clustering of daily profiles and a flow model
"""
