"""DataFrame -> DataFrame operators.

- ``windows``: arrival stamps, watermarks, epoch-aligned windows and counts,
  closed windows for replays, pane-summed sliding windows.
- ``files``: file audits (rows, decode outcomes, late arrivals, redeliveries).
- ``keys``: raw-text key variants of one code.
- ``progress``: stream health analytics over progress records.
- ``relabel``: ordered regex rules turning metric samples into labelled series.
- ``scan``: ordered operations (running sums, previous row, top-k) that split hot groups.
"""
