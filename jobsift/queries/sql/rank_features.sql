SELECT request_id, id, words, typos, proximity, attribute, exactness FROM {{hits}} WHERE words > 0
