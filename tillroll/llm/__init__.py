"""Preparation of text, chat, web and vector data for training language models."""
