"""Detector response maps from photosensor simulation campaigns, built on Spark."""
