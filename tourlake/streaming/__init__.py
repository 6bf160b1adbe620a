"""Structured Streaming jobs over file sources.

Each job processes the files that have arrived since its last run and then stops, so it can be scheduled at any
frequency. None uses a watermark, because final results must be processed however late they arrive.
"""
