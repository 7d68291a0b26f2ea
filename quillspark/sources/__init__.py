"""Readers for landed inputs."""
