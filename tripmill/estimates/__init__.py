"""Sketches and samples that approximate the full trip dataset."""
