'[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'
