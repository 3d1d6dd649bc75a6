"""Jobs that turn raw text, web pages and chats into training data."""
