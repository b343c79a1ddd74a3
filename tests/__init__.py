"""Tests for the prorrata library."""
