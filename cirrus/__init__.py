"""cirrus: Spark jobs that ingest current-weather observations and publish compact readings.

Landed API responses are gated and flattened into a Celsius, city-local report; readings
travel as JSON messages on a topic and land in a keyed serving table and a warehouse table.
"""
