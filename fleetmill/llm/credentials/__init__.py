"""Detect and redact credentials: ``patterns`` matches known formats, ``tagger`` learns the rest, ``scan`` runs both."""
