"""Audience analytics: profiles, retention, sessions, charts and sketches."""
