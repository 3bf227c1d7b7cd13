"""Whole jobs and the named reports over a folder of loan tables."""
