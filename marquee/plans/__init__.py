"""End-to-end catalogue jobs, one function per published result."""
