"""Readers for the provider feed, extract requests, landed CSV text and CSV folders."""
