"""Runnable jobs: each reads the raw tables below a root folder, runs one
plan, writes what the job publishes, and returns its result as a DataFrame.
"""
