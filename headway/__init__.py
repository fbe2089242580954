"""headway: Spark jobs for a bus agency's live vehicle feed and GTFS timetable.

The package turns landed GTFS Realtime vehicle-position payloads into bronze rows,
keeps versioned static timetables, derives route keys and scheduled trip speeds,
builds validated daily silver tables and reports on collection health. Every job is
a lazy DataFrame plan; nothing is collected to the driver except scalar settings.

Layout:
  functions/  Column -> Column helpers (ids, geometry, time, numbers)
  sources/    table readers, payload parsing, GTFS files and archives, sinks
  operators/  reusable DataFrame -> DataFrame building blocks
  plans/      end-to-end batch jobs, one function per report
  streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
