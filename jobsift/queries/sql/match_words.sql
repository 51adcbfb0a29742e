SELECT request_id, id, words, typos FROM {{hits}}
