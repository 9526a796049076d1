"""Tests for the library. All invoices, books and names built here are synthetic."""
