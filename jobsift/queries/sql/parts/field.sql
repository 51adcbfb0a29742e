fields[list_position(header, '$1')]
