-- No built-in term holds white space, so each piece of the text is rewritten on its own.
coalesce(array_to_string(list_transform(
  regexp_extract_all(coalesce($1, ''), '[\t-\r\p{Z}\x{FEFF}]+|[^\t-\r\p{Z}\x{FEFF}]+'),
  lambda piece: list_transform(
    [regexp_extract(lower(piece),
       '^(objective-c|asp\.net|node\.js|next\.js|vue\.js|c/c\+\+|\.net|c\+\+|c#|f#)($|[.,;:!?)])', 1)],
    lambda found: if(found = '', piece, MAP {
      'objective-c': 'objectivec', 'asp.net': 'aspdotnet', 'node.js': 'nodejs',
      'next.js': 'nextjs', 'vue.js': 'vuejs', 'c/c++': 'c cpp', '.net': 'dotnet',
      'c++': 'cpp', 'c#': 'csharp', 'f#': 'fsharp'
    }[found] || substr(piece, length(found) + 1)))[1]), ''), '')
