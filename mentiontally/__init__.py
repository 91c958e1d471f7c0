"""mentiontally: named-entity tagging and mention counting on Spark.

Text records (a topic landed as a table, or a live stream) are tagged with
PERSON, LOCATION and ORGANIZATION spans, LOCATION mentions are counted per
place, per micro-batch counts are published as keyed messages, running totals
are kept durably and point lookups are answered against them.

Subpackages:

- ``sources``: table readers, message decoding and cleaning, stream sources,
  the labelled corpus reader.
- ``functions``: column expressions (span slices, message formats, token
  shapes and affixes).
- ``operators``: term-list loading, the taggers, counts, joins and analytics.
- ``plans``: whole batch jobs, one function per named query.
- ``streaming``: the streaming pipelines and the committed totals table.
"""

__version__ = "0.1.0"
