(?:$|[^\pL\pM\p{Nd}\p{Nl}\p{Pc}])
