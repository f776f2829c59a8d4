"""linetally: Spark analytics over raw line landings.

The package turns landed text lines (free prose, weather observations, patent
pairs, yearly readings, salaries, patient records, listening events and call
detail records) into typed rows, quarantines what does not parse, and runs the
counting, aggregation, de-identification, graph and streaming jobs on top.

Layout:

- ``functions``: column expressions (tokenising, strict number and time
  parsing, AES pseudonymisation) that stay inside Spark's generated code.
- ``sources``: readers for the landings and the parsers that split each one
  into well-formed rows and quarantined lines.
- ``operators``: reusable DataFrame operators (keyed aggregates, ranking,
  de-duplication, runs of days, graph iterations, sketches).
- ``plans``: the analyses themselves, each a function of DataFrames.
- ``sinks``: the text and table writers.
- ``streaming``: Structured Streaming and incremental versions of the jobs.
- ``catalog``: every analysis by name, as a function of (session, folder).
- ``cli``: the command line (single jobs, any analysis, streams, merges).
- ``session``: a session builder with the recommended settings and the
  shared checkpoint folder.
"""

__version__ = "0.1.0"

__all__ = ["catalog", "cli", "functions", "operators", "plans", "session", "sinks", "sources",
           "streaming"]
