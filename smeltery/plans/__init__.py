"""Spec-driven loads, each defined by a source, ordered steps, a declared schema and a target."""
