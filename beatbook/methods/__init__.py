"""Modus operandi (MO) analysis: code usage, code co-occurrence, and linking reports with similar MOs.

Codes are compared as exact strings, so ``344`` and ``0344`` are different codes.
"""
