"""Preparation of text for training: filtering, de-duplication, decontamination, sharding and tokenising of documents.

Operators take any DataFrame with an id and a text column; `reports` applies each to a folder's `documents` table.
"""
