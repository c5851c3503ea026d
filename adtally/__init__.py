"""Hourly job-advertising metrics on Spark.

Raw tracking beacons (clicks, conversions, qualified and unqualified
applications) carry their event time in version-1 UUIDs. The jobs here decode
that time, count accepted events per job, hour, publisher, campaign and group,
attach each job's company from the job topic, and append the result to an
append-only reporting table, as a batch, an increment or a stream.
"""
