"""Operations that prepare text corpora, web archives, embeddings and chats for training."""
