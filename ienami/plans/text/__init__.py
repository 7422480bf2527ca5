"""Text processing jobs for memos, conversation transcripts and documents."""
