"""Spark jobs for a city's urban mobility and environment data.

Parking snapshots become rolling occupancy per bay with municipality and
parish; air-quality sensor exports become hourly means and daily extremes;
bus and metro timetables become departure counts per stop; census records
become population per parish, sex and age band; and processed parking is
loaded into a small star schema for reporting.

Every job is a chain of ``DataFrame -> DataFrame`` functions that Catalyst
plans as a whole.  Paths are always arguments.
"""

__all__ = ["session", "schemas"]
