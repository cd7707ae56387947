"""Operators that prepare text, chats and embeddings for language-model training."""
