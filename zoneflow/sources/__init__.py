"""Readers, message codecs and writers for the event log and its dimensions."""
