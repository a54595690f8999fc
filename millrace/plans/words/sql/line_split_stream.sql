SELECT partition_no, offset_no, pos, word, msg_key FROM {{sentence_words}}
