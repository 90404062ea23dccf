"""Operators for preparing text, web pages, chats and vectors as training data."""
