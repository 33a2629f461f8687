"""Historical loan performance jobs: roll rates, delinquency spells, cohorts and forecasts.

Snapshots are first aggregated to one row per contract and month or run, so the size of any window
partitioned by contract is bounded by the number of months or runs.
"""
