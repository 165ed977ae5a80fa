"""Runnable jobs: each takes (spark, folder) and reads the landed tables of that folder."""
