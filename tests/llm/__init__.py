"""Tests for the corpus operators. All texts, chats and addresses in them are synthetic."""
