"""Tests for the library. All people, addresses, messages and credentials in the test data are fictional."""
